-- Every comparison on a supported object path found anywhere in a STIX
-- pattern (brackets, parentheses, AND, OR and WITHIN never hide one), typed by
-- its path and kept when its unquoted value is valid for that type.
with found as (
    select pattern_id, pattern,
           regexp_extract_all(pattern, '(?i)(?:^|[\s\[(])(file\s*:\s*hashes|ipv4-addr\s*:\s*value|x509-certificate\s*:\s*hashes|x-ja3-fingerprint\s*:\s*hash)[\w.''"-]*(?:\s+NOT)?\s*(?:!=|<>|<=|>=|=)\s*(''[^'']*''|"[^"]*"|[^\s\])]+)', 1) as paths,
           regexp_extract_all(pattern, '(?i)(?:^|[\s\[(])(file\s*:\s*hashes|ipv4-addr\s*:\s*value|x509-certificate\s*:\s*hashes|x-ja3-fingerprint\s*:\s*hash)[\w.''"-]*(?:\s+NOT)?\s*(?:!=|<>|<=|>=|=)\s*(''[^'']*''|"[^"]*"|[^\s\])]+)', 2) as raws
    from stix_patterns
), numbered as (
    select pattern_id, pattern, paths, raws, unnest(generate_series(1, len(paths))) as term_no
    from found
), typed as (
    select pattern_id, term_no::integer as term_no, raws[term_no] as raw,
           case lower(regexp_replace(paths[term_no], '\s+', '', 'g'))
                when 'file:hashes' then 'hash'
                when 'ipv4-addr:value' then 'ip'
                when 'x509-certificate:hashes' then 'cert_hash'
                when 'x-ja3-fingerprint:hash' then 'ja3' end as ioc_type
    from numbered
), valued as (
    select pattern_id, term_no, ioc_type,
           case when length(raw) >= 2 and ((raw[1] = '''' and raw[-1] = '''') or (raw[1] = '"' and raw[-1] = '"'))
                then substr(raw, 2, length(raw) - 2) else raw end as ioc
    from typed
), validated as (
    select pattern_id, term_no, ioc_type, ioc,
           case ioc_type
                when 'hash' then regexp_full_match(ioc, '[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64}')
                when 'cert_hash' then regexp_full_match(ioc, '[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64}')
                when 'ja3' then regexp_full_match(ioc, '[0-9a-fA-F]{32}')
                when 'ip' then regexp_full_match(ioc, '(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(?:\.(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])){3}')
                else false end as is_valid
    from valued
)
select pattern_id, term_no, ioc_type, ioc
from validated
where is_valid
