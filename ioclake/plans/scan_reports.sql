-- Distinct landed attempts (a row landed twice counts once) with the key
-- folded to lower case; everything else unchanged.
select endpoint, lower(ioc_key) as ioc_key, fetched_at, http_status, body, transport_error
from (select distinct endpoint, ioc_key, fetched_at, http_status, body, transport_error from lookup_reports)
