-- uses: payment_summary
SELECT order_id, payment_types FROM payment_summary
