with quotas as (
    select * from sales_salespersonquotahistory qualify row_number() over (partition by businessentityid, quotadate order by modifieddate desc) = 1
), orders as (
    select * from sales_salesorderheader qualify row_number() over (partition by salesorderid order by modifieddate desc) = 1
), periods as (
    select businessentityid, quotadate, salesquota,
           coalesce((select min(n.quotadate) from quotas n where n.businessentityid = q.businessentityid and n.quotadate > q.quotadate),
                    timestamp '2099-12-12') as period_end
    from quotas q
)
select p.businessentityid, p.quotadate, p.period_end, p.salesquota,
       count(o.salesorderid) as order_count,
       coalesce(sum(o.subtotal), 0) as sales,
       case when p.salesquota <> 0 then coalesce(sum(o.subtotal), 0)::double / p.salesquota::double end as attainment
from periods p
left join orders o on o.salespersonid = p.businessentityid and o.orderdate >= p.quotadate and o.orderdate < p.period_end
group by p.businessentityid, p.quotadate, p.period_end, p.salesquota
