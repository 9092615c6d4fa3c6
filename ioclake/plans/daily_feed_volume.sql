-- Per UTC landing day of the selected documents: documents, invalid documents,
-- files with a document that day and distinct indicators among that day's
-- candidates.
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
),
json_strings as (
    select r.source_file, r.doc_no,
           row_number() over (partition by r.source_file, r.doc_no order by t.id) as value_no,
           json_extract_string(t.value, '$') as ioc
    from routed r, json_tree(r.doc) t
    where r.format = 'json' and t.type = 'VARCHAR'
), json_iocs as (
    select source_file, doc_no, value_no::integer as value_no,
           case when regexp_full_match(ioc, '[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64}') then 'hash' else 'ip' end as ioc_type, ioc
    from json_strings
    where regexp_full_match(ioc, '[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64}') or regexp_full_match(ioc, '(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(?:\.(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])){3}')
),
indicators as (
    select r.source_file, r.doc_no, e.key::integer as obj_no, json_extract_string(e.value, '$.pattern') as pattern
    from routed r, json_each(r.doc, '$.objects') e
    where r.format = 'stix' and json_type(r.doc, '$.objects') = 'ARRAY'
      and json_type(e.value) = 'OBJECT'
      and json_type(e.value, '$.type') = 'VARCHAR' and json_extract_string(e.value, '$.type') = 'indicator'
      and json_type(e.value, '$.pattern') = 'VARCHAR' and json_extract_string(e.value, '$.pattern') <> ''
),
found as (
    select source_file, doc_no, obj_no,
           regexp_extract_all(pattern, '(?i)(?:^|[\s\[(])(file\s*:\s*hashes|ipv4-addr\s*:\s*value|x509-certificate\s*:\s*hashes|x-ja3-fingerprint\s*:\s*hash)[\w.''"-]*(?:\s+NOT)?\s*(?:!=|<>|<=|>=|=)\s*(''[^'']*''|"[^"]*"|[^\s\])]+)', 1) as paths,
           regexp_extract_all(pattern, '(?i)(?:^|[\s\[(])(file\s*:\s*hashes|ipv4-addr\s*:\s*value|x509-certificate\s*:\s*hashes|x-ja3-fingerprint\s*:\s*hash)[\w.''"-]*(?:\s+NOT)?\s*(?:!=|<>|<=|>=|=)\s*(''[^'']*''|"[^"]*"|[^\s\])]+)', 2) as raws
    from indicators
), numbered as (
    select source_file, doc_no, obj_no, paths, raws, unnest(generate_series(1, len(paths))) as term_no
    from found
), typed as (
    select source_file, doc_no, obj_no, term_no::integer as term_no, raws[term_no] as raw,
           case lower(regexp_replace(paths[term_no], '\s+', '', 'g'))
                when 'file:hashes' then 'hash'
                when 'ipv4-addr:value' then 'ip'
                when 'x509-certificate:hashes' then 'cert_hash'
                when 'x-ja3-fingerprint:hash' then 'ja3' end as ioc_type
    from numbered
), valued as (
    select source_file, doc_no, obj_no, term_no, ioc_type,
           case when length(raw) >= 2 and ((raw[1] = '''' and raw[-1] = '''') or (raw[1] = '"' and raw[-1] = '"'))
                then substr(raw, 2, length(raw) - 2) else raw end as ioc
    from typed
), pattern_iocs as (
    select source_file, doc_no, obj_no, term_no, ioc_type, ioc
    from valued
    where case ioc_type
               when 'hash' then regexp_full_match(ioc, '[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64}')
               when 'cert_hash' then regexp_full_match(ioc, '[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64}')
               when 'ja3' then regexp_full_match(ioc, '[0-9a-fA-F]{32}')
               when 'ip' then regexp_full_match(ioc, '(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(?:\.(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])){3}')
               else false end
),
candidates as (
    select source_file, doc_no as pos_doc, obj_no as pos_obj, term_no as pos_term, ioc_type, ioc, lower(ioc) as ioc_key
    from pattern_iocs
    union all
    select source_file, doc_no, 0, value_no, ioc_type, ioc, lower(ioc)
    from json_iocs
),
landings as (
    select d.source_file, d.doc_no, min(d.landed_at) as landed_at
    from feed_docs d join selected_files s on d.source_file = s.source_file
    group by d.source_file, d.doc_no
),
days as (
    select l.source_file, l.doc_no, (l.landed_at at time zone 'UTC')::date as day, r.format
    from landings l join routed r on l.source_file = r.source_file and l.doc_no = r.doc_no
), day_keys as (
    select d.day, count(distinct (c.ioc_type, c.ioc_key)) as n_keys
    from candidates c join days d on c.source_file = d.source_file and c.pos_doc = d.doc_no
    group by d.day
), first_days as (
    select source_file, min(day) as day from days group by source_file
), new_files as (
    select day, count(*) as n_new_files from first_days group by day
)
select d.day, count(*) as n_docs, count(*) filter (where d.format = 'invalid') as n_invalid,
       count(distinct d.source_file) as n_files,
       coalesce(any_value(n.n_new_files), 0) as n_new_files, coalesce(any_value(k.n_keys), 0) as n_keys
from days d left join day_keys k on d.day = k.day left join new_files n on d.day = n.day
group by d.day
