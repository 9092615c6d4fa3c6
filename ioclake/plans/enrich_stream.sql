-- Enrichment of the feed documents streamed in landing order as one batch: as
-- the attribution of lookups and hits, except that a key's first lookup is
-- the file whose document carrying it landed first (ties by feed order).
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
sightings as (
    select source_file, ioc_type, ioc_key, first.ioc as ioc,
           first.pos_doc as pos_doc, first.pos_obj as pos_obj, first.pos_term as pos_term
    from (select source_file, ioc_type, ioc_key,
                 arg_min(struct_pack(ioc := ioc, pos_doc := pos_doc, pos_obj := pos_obj, pos_term := pos_term),
                         [pos_doc, pos_obj::bigint, pos_term::bigint]) as first
          from candidates
          group by source_file, ioc_type, ioc_key)
),
attempts as (
    select distinct endpoint, ioc_key, fetched_at, http_status, body, transport_error from lookup_reports
), report_judged as (
    select endpoint, lower(ioc_key) as ioc_key, fetched_at, http_status, body,
           http_status = 200
           and coalesce(json_valid(body)
                        and not regexp_matches(regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'),
                                               '(?i)nan|infinity|,\s*[\]}]'), false) as valid
    from attempts
), report_parsed as (
    -- JSON functions only ever see valid bodies of 200 responses.
    select *, case when valid then body end as doc from report_judged
), checked as (
    select endpoint, ioc_key, fetched_at, http_status, body, doc,
           coalesce(json_type(doc), '') <> 'OBJECT'
             or (json_type(doc, '$.data') is not null and json_type(doc, '$.data') <> 'OBJECT')
             or (json_type(doc, '$.data.attributes') is not null and json_type(doc, '$.data.attributes') <> 'OBJECT')
             or (json_type(doc, '$.data.attributes.last_analysis_stats') is not null and json_type(doc, '$.data.attributes.last_analysis_stats') <> 'OBJECT')
             as unexpected,
           (json_type(doc, '$.data.attributes.last_analysis_stats.malicious') is not null and json_type(doc, '$.data.attributes.last_analysis_stats.malicious') not in ('BIGINT', 'UBIGINT')) or (json_type(doc, '$.data.attributes.last_analysis_stats.suspicious') is not null and json_type(doc, '$.data.attributes.last_analysis_stats.suspicious') not in ('BIGINT', 'UBIGINT')) or (json_type(doc, '$.data.attributes.last_analysis_stats.harmless') is not null and json_type(doc, '$.data.attributes.last_analysis_stats.harmless') not in ('BIGINT', 'UBIGINT')) or (json_type(doc, '$.data.attributes.last_analysis_stats.undetected') is not null and json_type(doc, '$.data.attributes.last_analysis_stats.undetected') not in ('BIGINT', 'UBIGINT')) as bad_count,
           (case when (coalesce(json_type(doc, '$.data.attributes.first_submission_date'), 'NULL') <> 'NULL' and not (json_type(doc, '$.data.attributes.first_submission_date') in ('BIGINT', 'UBIGINT', 'DOUBLE') and try_cast(json_extract(doc, '$.data.attributes.first_submission_date') as double) = 0) and not (json_type(doc, '$.data.attributes.first_submission_date') = 'VARCHAR' and json_extract_string(doc, '$.data.attributes.first_submission_date') = '') and not (json_type(doc, '$.data.attributes.first_submission_date') = 'BOOLEAN' and try_cast(json_extract(doc, '$.data.attributes.first_submission_date') as boolean) = false) and not (json_type(doc, '$.data.attributes.first_submission_date') = 'ARRAY' and json_array_length(doc, '$.data.attributes.first_submission_date') = 0) and not (json_type(doc, '$.data.attributes.first_submission_date') = 'OBJECT' and len(json_keys(doc, '$.data.attributes.first_submission_date')) = 0)) then (coalesce(json_type(doc, '$.data.attributes.first_submission_date'), 'NULL') <> 'NULL' and json_type(doc, '$.data.attributes.first_submission_date') not in ('BIGINT', 'UBIGINT')) else case when (coalesce(json_type(doc, '$.data.attributes.first_seen_itw_date'), 'NULL') <> 'NULL' and not (json_type(doc, '$.data.attributes.first_seen_itw_date') in ('BIGINT', 'UBIGINT', 'DOUBLE') and try_cast(json_extract(doc, '$.data.attributes.first_seen_itw_date') as double) = 0) and not (json_type(doc, '$.data.attributes.first_seen_itw_date') = 'VARCHAR' and json_extract_string(doc, '$.data.attributes.first_seen_itw_date') = '') and not (json_type(doc, '$.data.attributes.first_seen_itw_date') = 'BOOLEAN' and try_cast(json_extract(doc, '$.data.attributes.first_seen_itw_date') as boolean) = false) and not (json_type(doc, '$.data.attributes.first_seen_itw_date') = 'ARRAY' and json_array_length(doc, '$.data.attributes.first_seen_itw_date') = 0) and not (json_type(doc, '$.data.attributes.first_seen_itw_date') = 'OBJECT' and len(json_keys(doc, '$.data.attributes.first_seen_itw_date')) = 0)) then (coalesce(json_type(doc, '$.data.attributes.first_seen_itw_date'), 'NULL') <> 'NULL' and json_type(doc, '$.data.attributes.first_seen_itw_date') not in ('BIGINT', 'UBIGINT')) else (coalesce(json_type(doc, '$.data.attributes.creation_date'), 'NULL') <> 'NULL' and json_type(doc, '$.data.attributes.creation_date') not in ('BIGINT', 'UBIGINT')) end end) or (case when (coalesce(json_type(doc, '$.data.attributes.last_analysis_date'), 'NULL') <> 'NULL' and not (json_type(doc, '$.data.attributes.last_analysis_date') in ('BIGINT', 'UBIGINT', 'DOUBLE') and try_cast(json_extract(doc, '$.data.attributes.last_analysis_date') as double) = 0) and not (json_type(doc, '$.data.attributes.last_analysis_date') = 'VARCHAR' and json_extract_string(doc, '$.data.attributes.last_analysis_date') = '') and not (json_type(doc, '$.data.attributes.last_analysis_date') = 'BOOLEAN' and try_cast(json_extract(doc, '$.data.attributes.last_analysis_date') as boolean) = false) and not (json_type(doc, '$.data.attributes.last_analysis_date') = 'ARRAY' and json_array_length(doc, '$.data.attributes.last_analysis_date') = 0) and not (json_type(doc, '$.data.attributes.last_analysis_date') = 'OBJECT' and len(json_keys(doc, '$.data.attributes.last_analysis_date')) = 0)) then (coalesce(json_type(doc, '$.data.attributes.last_analysis_date'), 'NULL') <> 'NULL' and json_type(doc, '$.data.attributes.last_analysis_date') not in ('BIGINT', 'UBIGINT')) else (coalesce(json_type(doc, '$.data.attributes.last_modification_date'), 'NULL') <> 'NULL' and json_type(doc, '$.data.attributes.last_modification_date') not in ('BIGINT', 'UBIGINT')) end)
             or ((coalesce(json_type(doc, '$.data.attributes.last_submission_date'), 'NULL') <> 'NULL' and json_type(doc, '$.data.attributes.last_submission_date') not in ('BIGINT', 'UBIGINT'))) as bad_date,
           case when (coalesce(json_type(doc, '$.data.attributes.first_submission_date'), 'NULL') <> 'NULL' and not (json_type(doc, '$.data.attributes.first_submission_date') in ('BIGINT', 'UBIGINT', 'DOUBLE') and try_cast(json_extract(doc, '$.data.attributes.first_submission_date') as double) = 0) and not (json_type(doc, '$.data.attributes.first_submission_date') = 'VARCHAR' and json_extract_string(doc, '$.data.attributes.first_submission_date') = '') and not (json_type(doc, '$.data.attributes.first_submission_date') = 'BOOLEAN' and try_cast(json_extract(doc, '$.data.attributes.first_submission_date') as boolean) = false) and not (json_type(doc, '$.data.attributes.first_submission_date') = 'ARRAY' and json_array_length(doc, '$.data.attributes.first_submission_date') = 0) and not (json_type(doc, '$.data.attributes.first_submission_date') = 'OBJECT' and len(json_keys(doc, '$.data.attributes.first_submission_date')) = 0)) then case when json_type(doc, '$.data.attributes.first_submission_date') in ('BIGINT', 'UBIGINT') then try_cast(json_extract(doc, '$.data.attributes.first_submission_date') as bigint) end else case when (coalesce(json_type(doc, '$.data.attributes.first_seen_itw_date'), 'NULL') <> 'NULL' and not (json_type(doc, '$.data.attributes.first_seen_itw_date') in ('BIGINT', 'UBIGINT', 'DOUBLE') and try_cast(json_extract(doc, '$.data.attributes.first_seen_itw_date') as double) = 0) and not (json_type(doc, '$.data.attributes.first_seen_itw_date') = 'VARCHAR' and json_extract_string(doc, '$.data.attributes.first_seen_itw_date') = '') and not (json_type(doc, '$.data.attributes.first_seen_itw_date') = 'BOOLEAN' and try_cast(json_extract(doc, '$.data.attributes.first_seen_itw_date') as boolean) = false) and not (json_type(doc, '$.data.attributes.first_seen_itw_date') = 'ARRAY' and json_array_length(doc, '$.data.attributes.first_seen_itw_date') = 0) and not (json_type(doc, '$.data.attributes.first_seen_itw_date') = 'OBJECT' and len(json_keys(doc, '$.data.attributes.first_seen_itw_date')) = 0)) then case when json_type(doc, '$.data.attributes.first_seen_itw_date') in ('BIGINT', 'UBIGINT') then try_cast(json_extract(doc, '$.data.attributes.first_seen_itw_date') as bigint) end else case when json_type(doc, '$.data.attributes.creation_date') in ('BIGINT', 'UBIGINT') then try_cast(json_extract(doc, '$.data.attributes.creation_date') as bigint) end end end as first_s,
           case when (coalesce(json_type(doc, '$.data.attributes.last_analysis_date'), 'NULL') <> 'NULL' and not (json_type(doc, '$.data.attributes.last_analysis_date') in ('BIGINT', 'UBIGINT', 'DOUBLE') and try_cast(json_extract(doc, '$.data.attributes.last_analysis_date') as double) = 0) and not (json_type(doc, '$.data.attributes.last_analysis_date') = 'VARCHAR' and json_extract_string(doc, '$.data.attributes.last_analysis_date') = '') and not (json_type(doc, '$.data.attributes.last_analysis_date') = 'BOOLEAN' and try_cast(json_extract(doc, '$.data.attributes.last_analysis_date') as boolean) = false) and not (json_type(doc, '$.data.attributes.last_analysis_date') = 'ARRAY' and json_array_length(doc, '$.data.attributes.last_analysis_date') = 0) and not (json_type(doc, '$.data.attributes.last_analysis_date') = 'OBJECT' and len(json_keys(doc, '$.data.attributes.last_analysis_date')) = 0)) then case when json_type(doc, '$.data.attributes.last_analysis_date') in ('BIGINT', 'UBIGINT') then try_cast(json_extract(doc, '$.data.attributes.last_analysis_date') as bigint) end else case when json_type(doc, '$.data.attributes.last_modification_date') in ('BIGINT', 'UBIGINT') then try_cast(json_extract(doc, '$.data.attributes.last_modification_date') as bigint) end end as last_s,
           case when json_type(doc, '$.data.attributes.last_submission_date') in ('BIGINT', 'UBIGINT') then try_cast(json_extract(doc, '$.data.attributes.last_submission_date') as bigint) end as submitted_s,
           coalesce(case when json_type(doc, '$.data.attributes.last_analysis_stats.malicious') in ('BIGINT', 'UBIGINT') then try_cast(json_extract(doc, '$.data.attributes.last_analysis_stats.malicious') as bigint) end, 0) as c_malicious,
           coalesce(case when json_type(doc, '$.data.attributes.last_analysis_stats.suspicious') in ('BIGINT', 'UBIGINT') then try_cast(json_extract(doc, '$.data.attributes.last_analysis_stats.suspicious') as bigint) end, 0) as c_suspicious,
           coalesce(case when json_type(doc, '$.data.attributes.last_analysis_stats.harmless') in ('BIGINT', 'UBIGINT') then try_cast(json_extract(doc, '$.data.attributes.last_analysis_stats.harmless') as bigint) end, 0) as c_harmless,
           coalesce(case when json_type(doc, '$.data.attributes.last_analysis_stats.undetected') in ('BIGINT', 'UBIGINT') then try_cast(json_extract(doc, '$.data.attributes.last_analysis_stats.undetected') as bigint) end, 0) as c_undetected
    from report_parsed
), outcomes as (
    select endpoint, ioc_key, fetched_at, http_status, body, doc,
           case when http_status is null then 'network'
                when http_status = 401 then 'invalid_key'
                when http_status = 429 then 'rate_limited'
                when http_status = 404 then 'not_found'
                when http_status <> 200 then 'http_error'
                when unexpected then 'unexpected'
                when bad_count or bad_date then 'normalization' end as error_kind,
           first_s, last_s, submitted_s, c_malicious, c_suspicious, c_harmless, c_undetected
    from checked
), records as (
    select endpoint, ioc_key, fetched_at, body, doc, error_kind is null as query_success, error_kind,
           case when error_kind is null then c_malicious >= 3 end as malicious,
           case when error_kind is null and c_malicious + c_suspicious + c_harmless + c_undetected > 0
                then round_even(c_malicious / (c_malicious + c_suspicious + c_harmless + c_undetected), 4) end as raw_score,
           case when error_kind is null then case when (first_s) between -62135596800 and 253402300799 then to_timestamp(first_s) end end as first_seen,
           case when error_kind is null then case when (last_s) between -62135596800 and 253402300799 then to_timestamp(last_s) end end as last_seen,
           case when error_kind is null and endpoint = 'files' then case when (submitted_s) between -62135596800 and 253402300799 then to_timestamp(submitted_s) end end as last_submission_date,
           case when error_kind is null then c_malicious end as n_malicious,
           case when error_kind is null then c_suspicious end as n_suspicious,
           case when error_kind is null then c_harmless end as n_harmless,
           case when error_kind is null then c_undetected end as n_undetected
    from outcomes
),
cache as (
    select endpoint, ioc_key, query_success as cached, fetched_at, error_kind, malicious, raw_score,
           first_seen, last_seen, doc
    from (select *, row_number() over (
                     partition by endpoint, ioc_key
                     order by case when query_success then 0 else 1 end,
                              case when query_success then epoch_us(fetched_at) else -epoch_us(fetched_at) end,
                              body asc nulls first) as choice
          from records)
    where choice = 1
),
queryable as (
    select source_file, ioc_type, ioc_key, ioc, pos_doc, pos_obj, pos_term,
           case when ioc_type = 'ip' then 'ip_addresses' else 'files' end as endpoint
    from sightings
    where ioc_type in ('hash', 'ip', 'cert_hash')
), enriched as (
    select q.source_file, q.ioc_type, q.ioc_key, q.ioc, q.endpoint, q.pos_doc, q.pos_obj, q.pos_term,
           'virustotal' as source,
           coalesce(c.cached, false) as query_success,
           case when coalesce(c.cached, false) then null else coalesce(c.error_kind, 'not_fetched') end as error_kind,
           case when c.cached then c.malicious end as malicious,
           case when c.cached then c.raw_score end as raw_score,
           case when c.cached then c.first_seen end as first_seen,
           case when c.cached then c.last_seen end as last_seen,
           case when c.cached then c.doc end as doc
    from queryable q
    left join cache c on q.endpoint = c.endpoint and q.ioc_key = c.ioc_key
), firsts as (
    select ioc_type, ioc_key,
           arg_min(struct_pack(file := source_file, ioc := ioc), string_split(source_file, '/')) as first
    from enriched
    where query_success
    group by ioc_type, ioc_key
), results as (
    select e.source_file, e.ioc_type, e.ioc_key, e.endpoint, e.source, e.query_success, e.error_kind,
           e.malicious, e.raw_score, e.first_seen, e.last_seen, e.doc, e.pos_doc, e.pos_obj, e.pos_term,
           case when e.query_success then f.first.ioc else e.ioc end as ioc,
           coalesce(e.query_success and e.source_file <> f.first.file, false) as cache_hit,
           case when e.query_success
                then 'https://www.virustotal.com/gui/' || case when e.ioc_type = 'ip' then 'ip-address' else 'file' end
                     || '/' || f.first.ioc || '/detection' end as source_url
    from enriched e
    left join firsts f on e.ioc_type = f.ioc_type and e.ioc_key = f.ioc_key
),
landings as (
    select d.source_file, d.doc_no, min(d.landed_at) as landed_at
    from feed_docs d join selected_files s on d.source_file = s.source_file
    group by d.source_file, d.doc_no
),
file_landing as (
    select c.source_file, c.ioc_type, c.ioc_key, min(l.landed_at) as landed_at
    from candidates c join landings l on c.source_file = l.source_file and c.pos_doc = l.doc_no
    group by c.source_file, c.ioc_type, c.ioc_key
), stream_firsts as (
    select e.ioc_type, e.ioc_key,
           arg_min(struct_pack(file := e.source_file, ioc := e.ioc), struct_pack(t := f.landed_at, o := string_split(e.source_file, '/'))) as first
    from enriched e
    join file_landing f on f.source_file = e.source_file and f.ioc_type = e.ioc_type and f.ioc_key = e.ioc_key
    where e.query_success
    group by e.ioc_type, e.ioc_key
)
select e.source_file, e.ioc_type, e.ioc_key,
       case when e.query_success then f.first.ioc else e.ioc end as ioc,
       e.query_success, coalesce(e.query_success and e.source_file <> f.first.file, false) as cache_hit,
       e.error_kind
from enriched e left join stream_firsts f on e.ioc_type = f.ioc_type and e.ioc_key = f.ioc_key
