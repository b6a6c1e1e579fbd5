-- Product reviews with the rating decoded (DuckDB).
with d as (select max(dt) as day from catalog_lines),
e as (select distinct type, ts, data from db_changes where tbl = 'comment_info' and type in ('bootstrap-insert', 'insert')),
r as (select *, row_number() over (partition by json_extract_string(data, '$.id') order by ts, data) as rn from e),
dic as (
  select nullif(string_split(line, chr(9))[2], '') as code, min(nullif(string_split(line, chr(9))[3], '')) as name
  from catalog_lines, d where tbl = 'base_dic' and dt = d.day and nullif(string_split(line, chr(9))[4], '') = '12' group by 1
)
select json_extract_string(data, '$.id') as id, json_extract_string(data, '$.user_id') as user_id,
       json_extract_string(data, '$.sku_id') as sku_id, json_extract_string(data, '$.order_id') as order_id,
       strftime(try_cast(json_extract_string(data, '$.create_time') as timestamp), '%Y-%m-%d') as date_id,
       json_extract_string(data, '$.create_time') as create_time, json_extract_string(data, '$.appraise') as appraise_code,
       dic.name as appraise_name
from r left join dic on dic.code = json_extract_string(data, '$.appraise') where rn = 1
