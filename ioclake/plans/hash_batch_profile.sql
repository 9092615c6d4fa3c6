-- Per pasted list: all lines, blank lines, and lines by their status in the
-- cleaned list, where duplicates are judged across all batches in line order.
with trimmed as (
    select line_no, batch_id,
           regexp_replace(value,
               '\A[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z',
               '', 'g') as ioc
    from hash_submissions
), keyed as (
    select line_no, batch_id, ioc = '' as is_blank,
           case when ioc <> '' and regexp_full_match(ioc, '[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64}')
                then lower(ioc) end as ioc_key
    from trimmed
), marked as (
    select batch_id, is_blank,
           case when is_blank then null
                when ioc_key is null then 'invalid'
                when row_number() over (partition by ioc_key order by line_no) = 1 then 'accepted'
                else 'duplicate' end as status
    from keyed
)
select batch_id,
       count(*) as n_lines,
       count(*) filter (where is_blank) as n_blank,
       count(*) filter (where status = 'accepted') as n_accepted,
       count(*) filter (where status = 'invalid') as n_invalid,
       count(*) filter (where status = 'duplicate') as n_duplicate
from marked
group by batch_id
