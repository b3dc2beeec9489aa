select case when onlineorderflag then 'online' else 'desk' end as channel, salesorderid, status, totaldue, modifieddate,
       strftime(modifieddate, '%Y-%m') as month_key
from sales_salesorderheader
