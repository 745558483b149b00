with a as (
    select unit_id, min(ingest_ts) as first_ingest_ts, max(ingest_ts) as last_ingest_ts,
           count(distinct ingest_ts) - 1 as updates
    from fulfill_units group by unit_id
),
l as (
    select * from fulfill_units
    qualify row_number() over (partition by unit_id order by ingest_ts desc) = 1
)
select l.unit_id, l.status, l.fc, l.dest_pincode, l.product_id, l.reserve_ts, a.first_ingest_ts,
       a.last_ingest_ts, cast(a.updates as bigint) as updates
from l join a on a.unit_id = l.unit_id
