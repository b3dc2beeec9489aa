select businessentityid, nationalidnumber, jobtitle, gender, hiredate, rowguid, modifieddate, strftime(modifieddate, '%Y-%m') as month_key
from humanresources_employee
