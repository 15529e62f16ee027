-- Every version of every order in the common columns, with the reason for which it is rejected, if any.
-- uses: raw_documents
WITH orders AS (
    SELECT * FROM raw_documents WHERE entity_type = 'order'
), sent AS (
    SELECT raw_id, doc ->> '$.store_id' AS place, doc ->> '$.created_at' AS opened,
           [doc ->> '$.delivery_time', doc ->> '$.pickup_time', doc ->> '$.created_at'] AS closings,
           doc ->> '$.order_status' AS state, doc ->> '$.order_fulfillment_method' AS method,
           [[json_extract(doc, '$.order_subtotal')], [json_extract(doc, '$.tax_amount')],
            [json_extract(doc, '$.dasher_tip')], [json_extract(doc, '$.total_charged_to_consumer')]] AS money
    FROM orders WHERE source_name = 'doordash'
    UNION ALL
    SELECT raw_id, doc ->> '$.location_id', doc ->> '$.created_at', [doc ->> '$.closed_at'],
           doc ->> '$.state', doc ->> '$.fulfillments[0].type',
           [json_extract(doc, '$.line_items[*].gross_sales_money.amount'),
               [json_extract(doc, '$.total_tax_money.amount')],
            [json_extract(doc, '$.total_tip_money.amount')], [json_extract(doc, '$.total_money.amount')]]
    FROM orders WHERE source_name = 'square'
    UNION ALL
    SELECT raw_id, doc ->> '$.restaurantGuid', doc ->> '$.openedDate', [doc ->> '$.closedDate', doc ->> '$.paidDate'],
           concat_ws(',', CASE WHEN json_extract(doc, '$.voided')::VARCHAR = 'true' THEN 'voided' END,
                          CASE WHEN json_extract(doc, '$.deleted')::VARCHAR = 'true' THEN 'deleted' END),
           doc ->> '$.diningOption.behavior',
           [json_extract(doc, '$.checks[*].amount'), json_extract(doc, '$.checks[*].taxAmount'),
            json_extract(doc, '$.checks[*].tipAmount'), json_extract(doc, '$.checks[*].totalAmount')]
    FROM orders WHERE source_name = 'toast'
), present AS (
    SELECT orders.*, nullif(place, '') AS source_location_id,
           coalesce(state, '') AS status_code, coalesce(method, '') AS fulfillment_code,
           [nullif(opened, ''), [t FOR t IN closings IF t <> ''][1]] AS times,
           [[v::VARCHAR FOR v IN parts IF v::VARCHAR NOT IN ('null', '""')] FOR parts IN money] AS amounts
    FROM orders LEFT JOIN sent USING (raw_id)
), typed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)')
                 THEN try_cast(regexp_replace(t, '(T\d\d:\d\d)([Z+-])', '\1:00\2') AS TIMESTAMPTZ) END FOR t IN times]
                     AS instants,
           [coalesce(list_sum([try_cast(v AS BIGINT) FOR v IN parts]), 0)::BIGINT FOR parts IN amounts] AS sums,
           len([v FOR v IN flatten(amounts) IF NOT regexp_full_match(v, '-?\d+') OR try_cast(v AS BIGINT) IS NULL])
               AS bad_amounts
    FROM present
), locations AS (
    SELECT source_name, source_location_id, arg_max(location_id, (updated_at, location_id)) AS location_id
    FROM pos_locations GROUP BY ALL
)
SELECT raw_id, source_name, source_entity_id AS source_order_id, landed_at, is_latest, source_location_id, location_id,
       status_code, fulfillment_code, instants[1] AS created_at, instants[2] AS closed_at,
       CASE WHEN status_code = '' OR (source_name = 'doordash' AND status_code IN ('DELIVERED', 'PICKED_UP'))
            THEN 'completed'
            WHEN source_name = 'square' AND status_code = 'CANCELED' THEN 'cancelled'
            WHEN source_name = 'toast' THEN split_part(status_code, ',', 1)
            ELSE lower(status_code) END AS status,
       CASE WHEN source_name || ' ' || fulfillment_code IN ('doordash MERCHANT_DELIVERY', 'square SHIPMENT')
            THEN 'DELIVERY'
            WHEN source_name = 'toast' AND fulfillment_code IN ('TO_GO', 'TAKE_OUT') THEN 'PICKUP'
            ELSE fulfillment_code END AS fulfillment_method,
       sums[1] AS subtotal, sums[2] AS tax_amount, sums[3] AS tip_amount, sums[4] AS total_amount,
       CASE WHEN NOT known_source THEN 'unknown_source'
            WHEN doc IS NULL THEN 'malformed'
            WHEN source_location_id IS NULL OR times[1] IS NULL OR (source_name = 'square' AND times[2] IS NULL)
                 OR (source_name = 'doordash' AND 0 IN (len(amounts[1]), len(amounts[2]), len(amounts[4])))
                     THEN 'missing_required'
            WHEN list_count(instants) < list_count(times) OR bad_amounts > 0 THEN 'bad_value'
            WHEN location_id IS NULL THEN 'unknown_location' END AS reason
FROM typed LEFT JOIN locations USING (source_name, source_location_id)
