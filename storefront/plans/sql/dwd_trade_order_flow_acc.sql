-- Orders with their first time in each status, latest status and the seconds between (DuckDB).
with d as (select max(dt) as day from catalog_lines),
dic as (
  select nullif(string_split(line, chr(9))[2], '') as code, min(nullif(string_split(line, chr(9))[3], '')) as name
  from catalog_lines, d
  where tbl = 'base_dic' and dt = d.day and nullif(string_split(line, chr(9))[4], '') = '10'
  group by 1
),
changes as (
  select json_extract_string(data, '$.order_id') as order_id, json_extract_string(data, '$.order_status') as status,
         json_extract_string(data, '$.operate_time') as moved
  from db_changes where tbl = 'order_status_log' and type in ('bootstrap-insert', 'insert')
),
flow as (
  select order_id, min(moved) filter (where status = '1001') as placed, min(moved) filter (where status = '1002') as paid,
         min(moved) filter (where status = '1003') as cancelled, min(moved) filter (where status = '1004') as completed,
         min(moved) filter (where status = '1005') as requested, min(moved) filter (where status = '1006') as refunded,
         arg_max(status, moved || ' ' || status) as last
  from changes where order_id is not null and moved is not null group by 1
),
heads as (
  select json_extract_string(data, '$.id') as id, data,
         row_number() over (partition by json_extract_string(data, '$.id') order by ts nulls first, data) as rn
  from db_changes where tbl = 'order_info' and type in ('bootstrap-insert', 'insert')
)
select order_id, json_extract_string(data, '$.user_id') as user_id, json_extract_string(data, '$.province_id') as province_id,
       try_cast(json_extract_string(data, '$.total_amount') as decimal(16,2)) as total_amount,
       placed as placed_time, paid as paid_time, cancelled as cancelled_time, completed as completed_time,
       requested as refund_requested_time, refunded as refunded_time, last as last_status_code, dic.name as last_status_name,
       date_diff('second', try_cast(placed as timestamp), try_cast(paid as timestamp)) as pay_seconds,
       date_diff('second', try_cast(paid as timestamp), try_cast(completed as timestamp)) as complete_seconds,
       date_diff('second', try_cast(requested as timestamp), try_cast(refunded as timestamp)) as refund_seconds
from flow left join heads on heads.id = order_id and rn = 1 left join dic on dic.code = last
