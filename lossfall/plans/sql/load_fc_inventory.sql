select product_id, fc, date '1899-12-30' + day_serial as day,
       cast(coalesce(sum(on_hand), 0) as bigint) as on_hand, cast(count(*) as bigint) as source_rows
from fc_inventory group by product_id, fc, day_serial
