with gates as (
    select gate, brand, vertical, fc, bool_and(coalesce(flag = 0, false)) as blocked from (
        select gate, brand, vertical, unnest(['fc_aster', 'fc_birch', 'fc_cedar', 'fc_dune', 'fc_elm', 'fc_fern', 'fc_grove', 'fc_heath', 'fc_iris', 'fc_juniper', 'fc_kestrel', 'fc_larch', 'fc_maple']) as fc, unnest([fc_aster, fc_birch, fc_cedar, fc_dune, fc_elm, fc_fern, fc_grove, fc_heath, fc_iris, fc_juniper, fc_kestrel, fc_larch, fc_maple]) as flag
        from brand_gates)
    group by gate, brand, vertical, fc
)
select gate, brand, vertical, fc, not blocked as allowed from gates
