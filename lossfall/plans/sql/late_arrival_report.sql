select fc, cast(reserve_ts as date) as day, cast(count(*) as bigint) as report_rows,
       cast(sum(case when ingest_ts - reserve_ts > interval 24 hours then 1 else 0 end) as bigint)
           as late_rows,
       sum(case when ingest_ts - reserve_ts > interval 24 hours then 1 else 0 end) / count(*)
           as late_share,
       max(epoch(ingest_ts) - epoch(reserve_ts)) / 3600.0 as max_delay_hours
from fulfill_units group by 1, 2
