select specialofferid, description, discountpct, type, category, minqty, coalesce(maxqty, 0) as maxqty, startdate, enddate,
       rowguid, modifieddate, strftime(modifieddate, '%Y-%m') as month_key
from sales_specialoffer
