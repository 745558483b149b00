with lanes as (
    select distinct pincode, slot, fc from (
        select pincode, unnest(['L1_1', 'L1_2', 'L2_1', 'Z1_1', 'Z1_2', 'Z1_3', 'Z2_1', 'Z2_2']) as slot, unnest([L1_1, L1_2, L2_1, Z1_1, Z1_2, Z1_3, Z2_1, Z2_2]) as fc
        from pincodes)
    where fc is not null and fc not in ('', '0')
),
service as (
    select pincode, bool_or(coalesce(L1_1 not in ('', '0'), false) or coalesce(L1_2 not in ('', '0'), false) or coalesce(L2_1 not in ('', '0'), false) or coalesce(Z1_1 not in ('', '0'), false) or coalesce(Z1_2 not in ('', '0'), false) or coalesce(Z1_3 not in ('', '0'), false) or coalesce(Z2_1 not in ('', '0'), false) or coalesce(Z2_2 not in ('', '0'), false)) as serviceable
    from pincodes group by pincode
)
select fc,
       cast(count(distinct case when substr(slot, 1, 2) in ('L1', 'L2') then pincode end) as bigint)
           as local_destinations,
       cast(count(distinct case when substr(slot, 1, 2) in ('Z1', 'Z2') then pincode end) as bigint)
           as zonal_destinations
from lanes group by fc
union all
select null, cast(count(*) as bigint), cast(0 as bigint) from service where not serviceable
