-- Each submitted value as typed: a hash when it is wholly 32, 40 or 64 hex
-- digits (md5, sha1, sha256), an IPv4 address when it is four dot-separated
-- groups of one to three ASCII digits each at most 255; otherwise invalid.
with checked as (
    select line_no, value,
           regexp_full_match(value, '[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64}') as is_hash,
           regexp_full_match(value, '(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(?:\.(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])){3}') as is_ip
    from hash_submissions
)
select line_no,
       case when is_hash then 'hash' when is_ip then 'ip' end as ioc_type,
       case when is_hash then case length(value) when 32 then 'md5' when 40 then 'sha1' else 'sha256' end end as hash_algo,
       coalesce(is_hash or is_ip, false) as is_valid
from checked
