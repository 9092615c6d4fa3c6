-- Submitted lines trimmed of white space (tabs, CR and LF included), blank
-- lines dropped, each marked invalid (not a hash), accepted (first line of its
-- lower-cased hash over all batches) or duplicate.
with trimmed as (
    select line_no,
           regexp_replace(value,
               '\A[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z',
               '', 'g') as ioc
    from hash_submissions
), keyed as (
    select line_no, ioc,
           case when regexp_full_match(ioc, '[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64}') then lower(ioc) end as ioc_key
    from trimmed
    where ioc <> ''
)
select line_no, ioc, ioc_key,
       case when ioc_key is null then 'invalid'
            when row_number() over (partition by ioc_key order by line_no) = 1 then 'accepted'
            else 'duplicate' end as status
from keyed
