-- Cart rows not yet ordered in the business date's cart snapshot (DuckDB).
with d as (select max(dt) as day from catalog_lines),
c as (select string_split(line, chr(9)) as f from cart_lines, d where dt = d.day)
select nullif(f[1], '') as id, nullif(f[2], '') as user_id, nullif(f[3], '') as sku_id,
       nullif(f[7], '') as sku_name, try_cast(nullif(f[5], '') as bigint) as sku_num
from c where f[11] = '0'
