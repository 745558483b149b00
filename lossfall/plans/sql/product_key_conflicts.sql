select product_id, cast(count(distinct product_key) as bigint) as n_keys,
       list_sort(list_distinct(list(category))) as categories,
       max(product_key) as latest_key
from products group by product_id
having count(distinct product_key) >= 2
