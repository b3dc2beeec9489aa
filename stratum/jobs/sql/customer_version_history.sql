with versions as (
    select distinct customerid, modifieddate, coalesce(personid, -1) as personid, coalesce(storeid, -1) as storeid, territoryid
    from sales_customer
)
select v.customerid, v.modifieddate as valid_from,
       coalesce(min(n.modifieddate), timestamp '2099-12-12') as valid_to,
       min(n.modifieddate) is null as is_current,
       v.personid, v.storeid, v.territoryid
from versions v
left join versions n on n.customerid = v.customerid and n.modifieddate > v.modifieddate
group by v.customerid, v.modifieddate, v.personid, v.storeid, v.territoryid
