with lanes as (
    select distinct pincode, slot, fc from (
        select pincode, unnest(['L1_1', 'L1_2', 'L2_1', 'Z1_1', 'Z1_2', 'Z1_3', 'Z2_1', 'Z2_2']) as slot, unnest([L1_1, L1_2, L2_1, Z1_1, Z1_2, Z1_3, Z2_1, Z2_2]) as fc
        from pincodes)
    where fc is not null and fc not in ('', '0')
)
select pincode, slot, fc from lanes
