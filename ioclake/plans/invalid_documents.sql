-- Quarantine list: invalid selected documents with their UTF-8 length and why
-- (empty, null_objects or not_json).
with selected_files as (
    select distinct source_file
    from feed_files
    where source_file is not null
      and (suffix(source_file, '.json') or suffix(source_file, '.jsonl'))
      and not list_contains(string_split(source_file, '/'), 'output')
), docs as (
    select distinct d.source_file, d.doc_no, d.content
    from feed_docs d
    join selected_files s on d.source_file = s.source_file
), judged as (
    -- One JSON value and nothing else: the parser must accept the text, and
    -- outside string literals there may be no NaN, Infinity or trailing comma.
    select source_file, doc_no, content,
           coalesce(json_valid(content)
                    and not regexp_matches(regexp_replace(content, '"(?:[^"\\]|\\.)*"', '""', 'g'),
                                           '(?i)nan|infinity|,\s*[\]}]'), false) as valid
    from docs
), parsed as (
    -- JSON functions only ever see valid text.
    select source_file, doc_no, content, valid, case when valid then content end as doc
    from judged
), routed as (
    select source_file, doc_no, content, doc,
           case when not valid then 'invalid'
                when json_type(doc) = 'OBJECT' and json_type(doc, '$.type') = 'VARCHAR'
                     and json_extract_string(doc, '$.type') = 'bundle'
                     and json_type(doc, '$.objects') is not null
                then case when json_type(doc, '$.objects') in ('NULL', 'BOOLEAN', 'BIGINT', 'UBIGINT', 'DOUBLE')
                          then 'invalid' else 'stix' end
                else 'json' end as format,
           case when not valid and regexp_full_match(content, '[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') then 'empty'
                when not valid then 'not_json'
                when json_type(doc) = 'OBJECT' and json_type(doc, '$.type') = 'VARCHAR'
                     and json_extract_string(doc, '$.type') = 'bundle'
                     and json_type(doc, '$.objects') in ('NULL', 'BOOLEAN', 'BIGINT', 'UBIGINT', 'DOUBLE')
                then 'null_objects' end as reason
    from parsed
)
select source_file, doc_no, strlen(content)::bigint as n_bytes, reason from routed where format = 'invalid'
