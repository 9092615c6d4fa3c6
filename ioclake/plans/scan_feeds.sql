-- Documents of the feed files found under existing roots: names ending in
-- .json or .jsonl, no path component named output, each path once; repeated
-- landings of a document collapse.  feed_rank orders paths component by
-- component.
with selected as (
    select distinct source_file
    from feed_files
    where source_file is not null
      and (suffix(source_file, '.json') or suffix(source_file, '.jsonl'))
      and not list_contains(string_split(source_file, '/'), 'output')
), ranked as (
    select source_file, dense_rank() over (order by string_split(source_file, '/'))::integer as feed_rank
    from selected
)
select distinct d.source_file, d.doc_no, d.content, r.feed_rank
from feed_docs d
join ranked r on d.source_file = r.source_file
