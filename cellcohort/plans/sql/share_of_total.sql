-- Each order line's share of its order's extended price.
SELECT l_orderkey, l_linenumber, l_extendedprice,
    sum(l_extendedprice) OVER (PARTITION BY l_orderkey) AS group_total,
    CASE WHEN l_extendedprice IS NULL OR coalesce(sum(l_extendedprice) OVER (PARTITION BY l_orderkey), 0) = 0 THEN NULL
         ELSE round(100 * l_extendedprice / sum(l_extendedprice) OVER (PARTITION BY l_orderkey), 6) END AS share
FROM lineitem
