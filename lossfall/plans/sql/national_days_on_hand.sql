with stock as (
    select product_id, fc, day_serial, coalesce(sum(on_hand), 0) as on_hand
    from fc_inventory where date '1899-12-30' + day_serial <= date '2025-05-31'
    group by product_id, fc, day_serial
    qualify row_number() over (partition by product_id, fc order by day_serial desc) = 1
),
stocked as (
    select product_id, sum(on_hand) as on_hand, count(*) filter (on_hand > 0) as fcs_in_stock from stock group by all
),
latest as (
    select * from fulfill_units qualify row_number() over (partition by unit_id order by ingest_ts desc) = 1
),
sold as (
    select product_id, count(*) as units_28d from latest
    where cast(reserve_ts as date) between date '2025-05-04' and date '2025-05-31'
      and status not in ('customer_cancelled', 'seller_cancelled', 'warehouse_cancellation_requested',
                         'procurement_cancellation_requested')
    group by all
)
select product_id, cast(coalesce(on_hand, 0) as bigint) as on_hand, coalesce(fcs_in_stock, 0) as fcs_in_stock,
       coalesce(units_28d, 0) as units_28d, coalesce(on_hand, 0) / (units_28d / 28.0) as days_on_hand
from stocked full join sold using (product_id)
