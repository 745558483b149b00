with latest as (
    select * from fulfill_units
    qualify row_number() over (partition by unit_id order by ingest_ts desc) = 1
),
pairs as (
    select product_id, dest_pincode, count(*) as national_units from latest
    where status not in ('customer_cancelled', 'seller_cancelled', 'warehouse_cancellation_requested', 'procurement_cancellation_requested')
      and not coalesce(lower(trim(movement_type)) in ('local', 'zonal'), false)
    group by product_id, dest_pincode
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
blocked as (
    select product_id, dest_pincode from gated
    group by product_id, dest_pincode having not bool_or(tax_ok and vendor_ok and u2s_ok)
)
select product_id, fc, any_value(tax_ok) as tax_ok, any_value(vendor_ok) as vendor_ok, any_value(u2s_ok) as u2s_ok,
       count(*) as destinations, cast(sum(national_units) as bigint) as unlocked_units
from gated join blocked using (product_id, dest_pincode) join pairs using (product_id, dest_pincode)
group by product_id, fc
