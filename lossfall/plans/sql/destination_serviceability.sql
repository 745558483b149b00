with service as (
    select pincode, bool_or(coalesce(L1_1 not in ('', '0'), false) or coalesce(L1_2 not in ('', '0'), false) or coalesce(L2_1 not in ('', '0'), false) or coalesce(Z1_1 not in ('', '0'), false) or coalesce(Z1_2 not in ('', '0'), false) or coalesce(Z1_3 not in ('', '0'), false) or coalesce(Z2_1 not in ('', '0'), false) or coalesce(Z2_2 not in ('', '0'), false)) as serviceable
    from pincodes group by pincode
)
select pincode, serviceable from service
