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
lanes as (
    select distinct pincode, slot, fc from (
        select pincode, unnest(['L1_1', 'L1_2', 'L2_1', 'Z1_1', 'Z1_2', 'Z1_3', 'Z2_1', 'Z2_2']) as slot, unnest([L1_1, L1_2, L2_1, Z1_1, Z1_2, Z1_3, Z2_1, Z2_2]) as fc
        from pincodes)
    where fc is not null and fc not in ('', '0')
),
prod as (
    select * from products
    qualify row_number() over (partition by product_id order by product_key desc) = 1
),
gates as (
    select gate, brand, vertical, fc, bool_and(coalesce(flag = 0, false)) as blocked from (
        select gate, brand, vertical, unnest(['fc_aster', 'fc_birch', 'fc_cedar', 'fc_dune', 'fc_elm', 'fc_fern', 'fc_grove', 'fc_heath', 'fc_iris', 'fc_juniper', 'fc_kestrel', 'fc_larch', 'fc_maple']) as fc, unnest([fc_aster, fc_birch, fc_cedar, fc_dune, fc_elm, fc_fern, fc_grove, fc_heath, fc_iris, fc_juniper, fc_kestrel, fc_larch, fc_maple]) as flag
        from brand_gates)
    group by gate, brand, vertical, fc
),
tax as (
    select product_id, fc, bool_and(coalesce(tax_allowed = 0, false)) as blocked
    from product_fc_policy group by product_id, fc
),
pairs as (select distinct product_id, dest_pincode from lane_units),
cand as (
    select distinct p.product_id, p.dest_pincode, l.fc
    from pairs p join lanes l on l.pincode = p.dest_pincode
),
gated as (
    select c.product_id, c.dest_pincode, c.fc,
           not coalesce(t.blocked, false) as tax_ok,
           not coalesce(v.blocked, false) as vendor_ok,
           not coalesce(u.blocked, false) as u2s_ok
    from cand c
    left join tax t on t.product_id = c.product_id and t.fc = c.fc
    left join prod p on p.product_id = c.product_id
    left join gates v on v.gate = 'vendor' and v.brand = p.brand and v.vertical = p.vertical
                     and v.fc = c.fc
    left join gates u on u.gate = 'u2s' and u.brand = p.brand and u.vertical = p.vertical
                     and u.fc = c.fc
),
shares as (
    select product_id, dest_pincode, fc,
           1.0 / count(*) over (partition by product_id, dest_pincode) as share
    from gated where tax_ok and vendor_ok and u2s_ok
),
pair_units as (
    select product_id, dest_pincode, sum(units) as units, sum(regional_units) as regional_units,
           sum(national_units) as national_units
    from lane_units group by product_id, dest_pincode
)
select s.product_id, s.dest_pincode, s.fc, s.share, p.national_units * s.share as allocated_loss
from shares s
join pair_units p on p.product_id = s.product_id and p.dest_pincode = s.dest_pincode
