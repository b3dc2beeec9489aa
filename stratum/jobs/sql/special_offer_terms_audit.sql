with lines as (
    select * from sales_salesorderdetail qualify row_number() over (partition by salesorderdetailid order by modifieddate desc) = 1
), orders as (
    select * from sales_salesorderheader qualify row_number() over (partition by salesorderid order by modifieddate desc) = 1
), checked as (
    select l.*, o.discountpct, o.minqty, o.maxqty, o.startdate, o.enddate, h.orderdate
    from lines l join sales_specialoffer o using (specialofferid) left join orders h using (salesorderid)
), breaches as (
    select salesorderdetailid, 'unknown_offer' as breach from lines
    where specialofferid not in (select specialofferid from sales_specialoffer)
    union all
    select salesorderdetailid, 'product' from checked c
    where not exists (select 1 from sales_specialofferproduct p where p.specialofferid = c.specialofferid and p.productid = c.productid)
    union all
    select salesorderdetailid, 'dates' from checked where orderdate not between startdate and enddate
    union all
    select salesorderdetailid, 'quantity' from checked where orderqty < minqty or orderqty > nullif(maxqty, 0)
    union all
    select salesorderdetailid, 'discount' from checked where unitpricediscount <> discountpct
)
select salesorderdetailid, breach, salesorderid, specialofferid, productid
from breaches join lines using (salesorderdetailid)
