select fc, date_trunc('hour', reserve_ts) as window_start,
       date_trunc('hour', reserve_ts) + interval 1 hour as window_end,
       cast(count(distinct unit_id) as bigint) as units
from fulfill_units
where ingest_ts <= date_trunc('hour', reserve_ts) + interval 7 hour
group by 1, 2, 3
