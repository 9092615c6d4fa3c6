-- One outcome per endpoint and key: its earliest success (ties by the smaller
-- body), else its latest failure (same ties).
with attempts as (
    select distinct endpoint, ioc_key, fetched_at, http_status, body, transport_error from lookup_reports
), judged as (
    select endpoint, lower(ioc_key) as ioc_key, fetched_at, http_status, body,
           http_status = 200
           and coalesce(json_valid(body)
                        and not regexp_matches(regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'),
                                               '(?i)nan|infinity|,\s*[\]}]'), false) as valid
    from attempts
), parsed as (
    -- JSON functions only ever see valid bodies of 200 responses.
    select *, case when valid then body end as doc from judged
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
    from parsed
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
           first_seen, last_seen
    from (select *, row_number() over (
                     partition by endpoint, ioc_key
                     order by case when query_success then 0 else 1 end,
                              case when query_success then epoch_us(fetched_at) else -epoch_us(fetched_at) end,
                              body asc nulls first) as choice
          from records)
    where choice = 1
)
select endpoint, ioc_key, cached, fetched_at, error_kind, malicious, raw_score, first_seen, last_seen from cache
