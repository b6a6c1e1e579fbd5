-- Coupon claims: inserted coupon_use rows, one per id (DuckDB).
with e as (
  select distinct type, ts, data from db_changes
  where tbl = 'coupon_use' and type in ('bootstrap-insert', 'insert')
),
r as (
  select json_extract_string(data, '$.id') as id, json_extract_string(data, '$.coupon_id') as coupon_id,
         json_extract_string(data, '$.user_id') as user_id, json_extract_string(data, '$.get_time') as get_time,
         row_number() over (partition by json_extract_string(data, '$.id') order by ts, data) as rn
  from e
)
select id, coupon_id, user_id, strftime(try_cast(get_time as timestamp), '%Y-%m-%d') as date_id, get_time
from r where rn = 1
