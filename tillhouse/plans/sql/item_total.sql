-- uses: order_items_clean
SELECT order_id, order_item_id, price, freight_value, item_total FROM order_items_clean
