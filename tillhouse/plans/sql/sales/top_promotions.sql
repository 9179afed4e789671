SELECT (row_number() OVER (ORDER BY total_discount DESC, promo_code))::INT AS rank, *
FROM (SELECT promo_code, round(sum(discount_amount::DECIMAL(28, 8)), 2)::DOUBLE AS total_discount,
             count(*) AS redemptions,
             round(sum(net), 2)::DOUBLE AS net_sales,
             coalesce(total_discount / nullif(round(sum(subtotal::DECIMAL(28, 8)), 2)::DOUBLE, 0), 0) AS discount_rate
      FROM current_sales
      WHERE NOT voided AND promo_code IS NOT NULL
      GROUP BY promo_code)
QUALIFY rank <= 10
