with prod as (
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
orders as (
    select * from purchase_orders
    qualify row_number() over (partition by po_id order by po_id) = 1
),
po_lines as (
    select po_id, fc, status, cast(created_at as date) as created_date, unnest(lines) as l
    from orders
),
raised as (
    select l.product_id as product_id, fc,
           created_date - cast(dayofweek(created_date) as integer) as wk,
           sum(l.quantity - coalesce(l.cancel_quantity, 0)) as raised
    from po_lines where status <> 'cancelled'
    group by 1, 2, 3
),
rec as (
    select product_id, fc, coalesce(sum(recommended), 0) as recommended
    from horizon group by product_id, fc
),
wks as (
    select distinct product_id, fc,
           snapshot_date - cast(dayofweek(snapshot_date) as integer) as wk
    from horizon
),
got as (
    select w.product_id, w.fc, sum(r.raised) as raised
    from wks w join raised r on r.product_id = w.product_id and r.fc = w.fc and r.wk = w.wk
    group by w.product_id, w.fc
)
select rec.product_id, rec.fc, cast(rec.recommended as bigint) as recommended,
       cast(coalesce(got.raised, 0) as bigint) as raised,
       cast(greatest(rec.recommended - coalesce(got.raised, 0), 0) as bigint) as adherence_gap
from rec left join got on got.product_id = rec.product_id and got.fc = rec.fc
