-- Products added to favourites: inserted favor_info rows, one per id (DuckDB).
with e as (select distinct type, ts, data from db_changes where tbl = 'favor_info' and type in ('bootstrap-insert', 'insert')),
r as (select *, row_number() over (partition by json_extract_string(data, '$.id') order by ts, data) as rn from e)
select json_extract_string(data, '$.id') as id, json_extract_string(data, '$.user_id') as user_id,
       json_extract_string(data, '$.sku_id') as sku_id,
       strftime(try_cast(json_extract_string(data, '$.create_time') as timestamp), '%Y-%m-%d') as date_id,
       json_extract_string(data, '$.create_time') as create_time
from r where rn = 1
