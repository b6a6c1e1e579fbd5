-- Order lines with order head, promotion, coupon and decoded source (DuckDB).
with d as (select max(dt) as day from catalog_lines),
env as (
  select distinct tbl, type, ts, data from db_changes
  where tbl in ('order_detail', 'order_info', 'order_detail_activity', 'order_detail_coupon')
    and type in ('bootstrap-insert', 'insert')
),
j as (
  select tbl, ts, data, json_extract_string(data, '$.id') as id,
         row_number() over (partition by tbl, json_extract_string(data, '$.id') order by ts, data) as rn
  from env
),
lines as (select ts, data from j where tbl = 'order_detail' and rn = 1),
heads as (
  select json_extract_string(data, '$.id') as order_id, json_extract_string(data, '$.user_id') as user_id,
         json_extract_string(data, '$.province_id') as province_id
  from j where tbl = 'order_info' and rn = 1
),
acts as (
  select json_extract_string(data, '$.order_detail_id') as line_id,
         arg_min(json_extract_string(data, '$.activity_id'), id) as activity_id,
         arg_min(json_extract_string(data, '$.activity_rule_id'), id) as activity_rule_id
  from j where tbl = 'order_detail_activity' group by 1
),
cps as (
  select json_extract_string(data, '$.order_detail_id') as line_id,
         arg_min(json_extract_string(data, '$.coupon_id'), id) as coupon_id
  from j where tbl = 'order_detail_coupon' group by 1
),
dic as (
  select nullif(string_split(line, chr(9))[2], '') as code, min(nullif(string_split(line, chr(9))[3], '')) as name
  from catalog_lines, d
  where tbl = 'base_dic' and dt = d.day and nullif(string_split(line, chr(9))[4], '') = '24'
  group by 1
)
select json_extract_string(l.data, '$.id') as id,
       json_extract_string(l.data, '$.order_id') as order_id,
       h.user_id, json_extract_string(l.data, '$.sku_id') as sku_id, h.province_id,
       a.activity_id, a.activity_rule_id, c.coupon_id,
       strftime(try_cast(json_extract_string(l.data, '$.create_time') as timestamp), '%Y-%m-%d') as date_id,
       json_extract_string(l.data, '$.create_time') as create_time,
       json_extract_string(l.data, '$.source_id') as source_id,
       json_extract_string(l.data, '$.source_type') as source_type_code,
       dic.name as source_type_name,
       try_cast(json_extract_string(l.data, '$.sku_num') as bigint) as sku_num,
       cast(try_cast(json_extract_string(l.data, '$.sku_num') as decimal(20,0))
            * try_cast(json_extract_string(l.data, '$.order_price') as decimal(16,2)) as decimal(16,2)) as split_original_amount,
       try_cast(json_extract_string(l.data, '$.split_activity_amount') as decimal(16,2)) as split_activity_amount,
       try_cast(json_extract_string(l.data, '$.split_coupon_amount') as decimal(16,2)) as split_coupon_amount,
       try_cast(json_extract_string(l.data, '$.split_total_amount') as decimal(16,2)) as split_total_amount
from lines l
left join heads h on h.order_id = json_extract_string(l.data, '$.order_id')
left join acts a on a.line_id = json_extract_string(l.data, '$.id')
left join cps c on c.line_id = json_extract_string(l.data, '$.id')
left join dic on dic.code = json_extract_string(l.data, '$.source_type')
