with pins as (
    select pincode, any_value(city) as city, any_value(state) as state, any_value(zone) as zone,
           any_value(city_tier) as city_tier, any_value(assets) as assets
    from pincodes group by pincode
),
on_time as (
    select * from fulfill_units
    where ingest_ts < cast(cast(reserve_ts as date) + 3 as timestamp)
),
firsts as (
    select * from on_time
    qualify row_number() over (partition by unit_id order by ingest_ts) = 1
)
select cast(f.reserve_ts as date) as day, lower(trim(g.zone)) as zone,
       cast(count(*) as bigint) as units,
       cast(sum(case when lower(trim(f.movement_type)) in ('local', 'zonal') then 1 else 0 end) as bigint) as regional_units,
       cast(count(*) - sum(case when lower(trim(f.movement_type)) in ('local', 'zonal') then 1 else 0 end) as bigint)
           as national_units
from firsts f left join pins g on g.pincode = f.dest_pincode
group by 1, 2
