-- Error taxonomy of each distinct attempt from its transport and HTTP outcome,
-- with the messages the library writes.
with attempts as (
    select distinct endpoint, ioc_key, fetched_at, http_status, body, transport_error from lookup_reports
)
select endpoint, lower(ioc_key) as ioc_key, fetched_at, http_status,
       case when http_status is null then 'network'
            when http_status = 200 then null
            when http_status = 401 then 'invalid_key'
            when http_status = 429 then 'rate_limited'
            when http_status = 404 then 'not_found'
            else 'http_error' end as error_kind,
       case when http_status is null then 'Request failed: ' || coalesce(transport_error, 'no response')
            when http_status = 200 then null
            when http_status = 401 then 'The service rejected the API key.'
            when http_status = 429 then 'The service rate limit was exceeded.'
            when http_status = 404 then '''' || lower(ioc_key) || ''' not found.'
            else 'HTTP ' || http_status::varchar || ': ' || coalesce(substr(body, 1, 200), '') end as error
from attempts
