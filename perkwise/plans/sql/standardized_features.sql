-- The model features at mean 0 and population variance 1.
SELECT
    user_id,
    coalesce(
        (COLUMNS(* EXCLUDE (user_id)) - avg(COLUMNS(* EXCLUDE (user_id))) OVER ())
            / nullif(stddev_pop(COLUMNS(* EXCLUDE (user_id))) OVER (), 0),
        0
    )
FROM ($user_model_features)
