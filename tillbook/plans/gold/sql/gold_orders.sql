-- uses: orders_with_metadata
SELECT order_id, o.source_name, source_order_id, o.created_at, closed_at, status, fulfillment_method,
       subtotal, tax_amount, tip_amount, total_amount,
       name AS location_name, city AS location_city, state AS location_state,
       unnest(json_transform(doc, '{"payment_type": "VARCHAR", "card_brand": "VARCHAR", "delivery_fee": "VARCHAR",
                                    "service_fee": "VARCHAR", "commission": "VARCHAR", "business_date": "VARCHAR",
                                    "server_name": "VARCHAR", "revenue_center": "VARCHAR"}'))
FROM orders_with_metadata o JOIN pos_locations USING (location_id)
