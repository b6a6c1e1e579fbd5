-- Order status changes, one per distinct (id, order, status, time), with the decoded status (DuckDB).
with d as (select max(dt) as day from catalog_lines),
dic as (
  select nullif(string_split(line, chr(9))[2], '') as code, min(nullif(string_split(line, chr(9))[3], '')) as name
  from catalog_lines, d
  where tbl = 'base_dic' and dt = d.day and nullif(string_split(line, chr(9))[4], '') = '10'
  group by 1
),
changes as (
  select distinct json_extract_string(data, '$.id') as id, json_extract_string(data, '$.order_id') as order_id,
         json_extract_string(data, '$.order_status') as status, json_extract_string(data, '$.operate_time') as operate_time
  from db_changes where tbl = 'order_status_log' and type in ('bootstrap-insert', 'insert')
)
select id, order_id, status as order_status_code, dic.name as order_status_name,
       strftime(try_cast(operate_time as timestamp), '%Y-%m-%d') as date_id, operate_time
from changes left join dic on dic.code = status
