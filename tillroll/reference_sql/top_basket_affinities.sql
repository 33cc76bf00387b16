-- over basket_pairs
SELECT category_a, category_b, orders_with_both, lift,
  CASE WHEN lift >= 1.2 THEN 'Affinity' WHEN lift <= 0.8 THEN 'Substitutes' ELSE 'Chance' END AS verdict,
  row_number() OVER (ORDER BY lift DESC, orders_with_both DESC, category_a, category_b) AS pair_rank
FROM basket_pairs WHERE orders_with_both >= 30 ORDER BY pair_rank LIMIT 25
