select pincode, any_value(zone) as zone,
       coalesce(array_to_string(list_sort(list_distinct(list_filter(
           list(list_value(L1_1, L1_2, L2_1))[1],
           lambda x: x is not null and x not in ('', '0')))), ','), '') as local_fcs
from pincodes
group by pincode
