with latest as (
    select * from fulfill_units
    qualify row_number() over (partition by unit_id order by ingest_ts desc) = 1
),
week_units as (
    select product_id, dest_pincode, fc, cast(reserve_ts as date) as day, seller_id,
           case when lower(trim(movement_type)) in ('local', 'zonal') then 1 else 0 end as regional
    from latest
    where cast(reserve_ts as date) between date '2025-05-25' and date '2025-05-31'
      and status not in ('customer_cancelled', 'seller_cancelled', 'warehouse_cancellation_requested', 'procurement_cancellation_requested')
),
lane_units as (
    select product_id, dest_pincode, fc, count(*) as units, sum(regional) as regional_units,
           count(*) - sum(regional) as national_units
    from week_units
    group by product_id, dest_pincode, fc
),
prod as (
    select * from products
    qualify row_number() over (partition by product_id order by product_key desc) = 1
),
catpol as (select distinct category, lead_time_floor, min_sales_depth from category_policy),
lead as (
    select distinct f.product_id, f.fc,
           case when f.lead_days is null then 7.0
                when f.lead_days = 0 then cast(c.lead_time_floor as double)
                else f.lead_days end as policy_lead_days
    from product_fc_policy f
    left join prod p on p.product_id = f.product_id
    left join catpol c on c.category = p.category
),
snap as (
    select *, cast(try_strptime(reco_date, '%d/%m/%Y') as date) as snapshot_date
    from reco_snapshots
),
used as (select * from snap where snapshot_date in (date '2025-05-20', date '2025-05-13', date '2025-05-06', date '2025-04-29', date '2025-04-22', date '2025-04-15', date '2025-04-08', date '2025-04-01')),
leads as (
    select product_id, fc, cast(ceil(policy_lead_days / 7) as integer) as h,
           date '2025-05-25' - cast(ceil(policy_lead_days) as integer) as back
    from lead where policy_lead_days is not null
),
targets as (select *, back - cast(dayofweek(back) as integer) as target_sunday from leads),
horizon as (
    select t.product_id, t.fc, u.snapshot_date,
           sum(case t.h when 1 then u.forecast_1 when 2 then u.forecast_2
                        when 3 then u.forecast_3 when 4 then u.forecast_4
                        else (u.forecast_1 + u.forecast_2 + u.forecast_3 + u.forecast_4) / 4
               end) as forecast_qty,
           sum(u.recommended) as recommended, sum(u.generated) as generated
    from targets t
    join used u on u.product_id = t.product_id and u.fc = t.fc
               and u.snapshot_date between t.target_sunday and t.target_sunday + 6
    group by t.product_id, t.fc, u.snapshot_date
),
sold as (select product_id, fc, sum(units) as units from lane_units group by product_id, fc),
planned as (select product_id, fc, sum(forecast_qty) as forecast from horizon group by product_id, fc)
select s.product_id, s.fc, cast(s.units as bigint) as units,
       greatest(s.units - coalesce(p.forecast, 0.0), 0.0) as forecast_gap
from sold s left join planned p on p.product_id = s.product_id and p.fc = s.fc
