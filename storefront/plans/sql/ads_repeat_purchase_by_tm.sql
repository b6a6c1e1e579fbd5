-- Per horizon and brand: share of buyers with at least two order lines of the brand (DuckDB).
with d as (select max(dt) as day from catalog_lines),
nd as (
    with d as (select max(dt) as day from catalog_lines),
    daily as (
        with d as (select max(dt) as day from catalog_lines),
        lines as (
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
        ),
        sku as (
            with d as (select max(dt) as day from catalog_lines),
            snap as (select tbl, string_split(line, chr(9)) as f from catalog_lines, d where dt = d.day),
            sku as (
              select nullif(f[1], '') as id, arg_min(f, (-len(list_filter(f[1:11], lambda x: x <> '')), f)) as f from snap where tbl = 'sku_info' and nullif(f[1], '') is not null group by 1
            ),
            spu as (select nullif(f[1], '') as id, min(nullif(f[2], '')) as spu_name from snap where tbl = 'spu_info' group by 1),
            c3 as (select nullif(f[1], '') as id, arg_min((nullif(f[2], ''), nullif(f[3], '')), (-len(list_filter(f[2:3], lambda x: x <> '')), nullif(f[2], ''), nullif(f[3], ''))) as v from snap where tbl = 'base_category3' group by 1),
            c2 as (select nullif(f[1], '') as id, arg_min((nullif(f[2], ''), nullif(f[3], '')), (-len(list_filter(f[2:3], lambda x: x <> '')), nullif(f[2], ''), nullif(f[3], ''))) as v from snap where tbl = 'base_category2' group by 1),
            c1 as (select nullif(f[1], '') as id, min(nullif(f[2], '')) as name from snap where tbl = 'base_category1' group by 1),
            tm as (select nullif(f[1], '') as id, min(nullif(f[2], '')) as tm_name from snap where tbl = 'base_trademark' group by 1),
            attrs as (
              select nullif(f[4], '') as sku_id,
                     list_sort(list(distinct {'attr_id': nullif(f[2], ''), 'value_id': nullif(f[3], ''),
                                              'attr_name': nullif(f[5], ''), 'value_name': nullif(f[6], '')}), 'ASC', 'NULLS FIRST') as sku_attr_values
              from snap where tbl = 'sku_attr_value' group by 1
            ),
            sales as (
              select nullif(f[2], '') as sku_id,
                     list_sort(list(distinct {'sale_attr_id': nullif(f[5], ''), 'sale_attr_value_id': nullif(f[4], ''),
                                              'sale_attr_name': nullif(f[6], ''), 'sale_attr_value_name': nullif(f[7], '')}), 'ASC', 'NULLS FIRST') as sku_sale_attr_values
              from snap where tbl = 'sku_sale_attr_value' group by 1
            )
            select sku.id, try_cast(nullif(f[3], '') as decimal(16,2)) as price, nullif(f[4], '') as sku_name,
                   nullif(f[5], '') as sku_desc, try_cast(nullif(f[6], '') as decimal(16,2)) as weight,
                   case f[10] when '1' then true when '0' then false end as is_sale,
                   nullif(f[2], '') as spu_id, spu.spu_name, nullif(f[8], '') as category3_id, c3.v[1] as category3_name,
                   c3.v[2] as category2_id, c2.v[1] as category2_name, c2.v[2] as category1_id, c1.name as category1_name,
                   nullif(f[7], '') as tm_id, tm.tm_name, attrs.sku_attr_values, sales.sku_sale_attr_values,
                   nullif(f[11], '') as create_time
            from sku
            left join spu on spu.id = nullif(f[2], '')
            left join c3 on c3.id = nullif(f[8], '')
            left join c2 on c2.id = c3.v[2]
            left join c1 on c1.id = c2.v[2]
            left join tm on tm.id = nullif(f[7], '')
            left join attrs on attrs.sku_id = sku.id
            left join sales on sales.sku_id = sku.id
        ),
        agg as (
          select user_id, sku_id, date_id as dt, count(*) as order_count_1d, sum(sku_num) as order_num_1d,
                 cast(sum(split_original_amount) as decimal(16,2)) as order_original_amount_1d,
                 cast(sum(coalesce(split_activity_amount, 0)) as decimal(16,2)) as activity_reduce_amount_1d,
                 cast(sum(coalesce(split_coupon_amount, 0)) as decimal(16,2)) as coupon_reduce_amount_1d,
                 cast(sum(split_total_amount) as decimal(16,2)) as order_total_amount_1d
          from lines, d where date_id <= d.day group by all
        )
        select agg.user_id, agg.sku_id, agg.dt, sku.sku_name, sku.category1_id, sku.category1_name, sku.category2_id,
               sku.category2_name, sku.category3_id, sku.category3_name, sku.tm_id, sku.tm_name,
               agg.order_count_1d, agg.order_num_1d, agg.order_original_amount_1d, agg.activity_reduce_amount_1d,
               agg.coupon_reduce_amount_1d, agg.order_total_amount_1d
        from agg left join sku on sku.id = agg.sku_id
    )
    select user_id, sku_id, sku_name, category1_id, category1_name, category2_id, category2_name, category3_id, category3_name, tm_id, tm_name,
           cast(sum(case when dt >= strftime(cast(d.day as date) - interval 6 day, '%Y-%m-%d') then order_count_1d else 0 end) as bigint) as order_count_7d,
           cast(sum(case when dt >= strftime(cast(d.day as date) - interval 6 day, '%Y-%m-%d') then order_num_1d else 0 end) as bigint) as order_num_7d,
           cast(sum(case when dt >= strftime(cast(d.day as date) - interval 6 day, '%Y-%m-%d') then order_original_amount_1d else 0 end) as decimal(16,2)) as order_original_amount_7d,
           cast(sum(case when dt >= strftime(cast(d.day as date) - interval 6 day, '%Y-%m-%d') then activity_reduce_amount_1d else 0 end) as decimal(16,2)) as activity_reduce_amount_7d,
           cast(sum(case when dt >= strftime(cast(d.day as date) - interval 6 day, '%Y-%m-%d') then coupon_reduce_amount_1d else 0 end) as decimal(16,2)) as coupon_reduce_amount_7d,
           cast(sum(case when dt >= strftime(cast(d.day as date) - interval 6 day, '%Y-%m-%d') then order_total_amount_1d else 0 end) as decimal(16,2)) as order_total_amount_7d,
           cast(sum(order_count_1d) as bigint) as order_count_30d,
           cast(sum(order_num_1d) as bigint) as order_num_30d,
           cast(sum(order_original_amount_1d) as decimal(16,2)) as order_original_amount_30d,
           cast(sum(activity_reduce_amount_1d) as decimal(16,2)) as activity_reduce_amount_30d,
           cast(sum(coupon_reduce_amount_1d) as decimal(16,2)) as coupon_reduce_amount_30d,
           cast(sum(order_total_amount_1d) as decimal(16,2)) as order_total_amount_30d,
           any_value(d.day) as dt
    from daily, d
    where dt <= d.day and dt >= strftime(cast(d.day as date) - interval 29 day, '%Y-%m-%d')
    group by user_id, sku_id, sku_name, category1_id, category1_name, category2_id, category2_name, category3_id, category3_name, tm_id, tm_name
),
long as (
  select 7 as n, user_id, tm_id, tm_name, order_count_7d as c from nd
  union all
  select 30 as n, user_id, tm_id, tm_name, order_count_30d as c from nd
),
per_user as (select n, user_id, tm_id, tm_name, sum(c) as c from long group by all),
g as (
  select n, tm_id, tm_name, count(*) filter (where c >= 1) as one, count(*) filter (where c >= 2) as two
  from per_user group by all
)
select (select day from d) as dt, n as recent_days, tm_id, tm_name,
       cast(cast((200 * two + one) // (2 * one) as decimal(18,0)) * 0.01 as decimal(16,2)) as order_repeat_rate
from g where one > 0
