-- Coupons applied to orders: bootstrap rows with a use time and updates that change it (DuckDB).
with e as (select distinct type, ts, data, old from db_changes where tbl = 'coupon_use')
select json_extract_string(data, '$.id') as id, json_extract_string(data, '$.coupon_id') as coupon_id,
       json_extract_string(data, '$.user_id') as user_id, json_extract_string(data, '$.order_id') as order_id,
       strftime(try_cast(json_extract_string(data, '$.using_time') as timestamp), '%Y-%m-%d') as date_id,
       json_extract_string(data, '$.using_time') as order_time
from e
where (type = 'bootstrap-insert' and json_extract_string(data, '$.using_time') is not null)
   or (type = 'update' and coalesce(map_contains(old, 'using_time'), false))
