-- uses: recipes_to_json
WITH latest AS (SELECT recipe_id, arg_max(ingredients, line_id) AS ingredients FROM recipes_to_json GROUP BY recipe_id),
mentions AS (
    SELECT recipe_id, i.quantity,
           trim(regexp_replace(translate(i.title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                               ' +', ' ', 'g'), ' ') AS ingredient,
           count(i.quantity) OVER (PARTITION BY ingredient, i.quantity) AS n_same
    FROM (SELECT recipe_id, unnest(ingredients) AS i FROM latest)
)
SELECT ingredient, count(*) AS n_mentions, count(DISTINCT recipe_id) AS n_recipes,
       count(*) - count(quantity) AS n_without_quantity, first(quantity ORDER BY n_same DESC, quantity) AS top_quantity
FROM mentions WHERE ingredient <> '' GROUP BY ingredient
