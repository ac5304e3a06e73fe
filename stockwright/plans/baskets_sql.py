"""Brute-force DuckDB reference queries for the basket reports, suitable for small tables only."""

from stockwright.plans.common_sql import rounded

PAIRS_CTE = """
members AS (SELECT DISTINCT txn_id, item FROM basket_lines WHERE item IS NOT NULL),
singles AS (
    SELECT item, count(*) AS baskets, (SELECT count(DISTINCT txn_id) FROM members) AS total
    FROM members GROUP BY item
),
pairs AS (
    SELECT p.*, x.baskets AS own, y.baskets AS other, x.total
    FROM (SELECT a.item, b.item AS partner, count(*) AS baskets
          FROM members a JOIN members b ON a.txn_id = b.txn_id AND a.item != b.item GROUP BY 1, 2) p
    JOIN singles x ON x.item = p.item JOIN singles y ON y.item = p.partner
)"""

_AFFINITY_CONDITION = (
    "baskets >= 5 AND 100::HUGEINT * baskets * total > 105::HUGEINT * own * other"
)

BASKETS = f"""
WITH {PAIRS_CTE}
SELECT txn_id, list_sort(list(item)) AS items, count(*)::INT AS item_count FROM members GROUP BY 1
"""

ITEM_SUPPORT = (
    f"WITH {PAIRS_CTE} SELECT item, baskets, baskets / total AS support FROM singles"
)

PAIR_SUPPORT = f"""
WITH {PAIRS_CTE}
SELECT item AS item_a, partner AS item_b, baskets, baskets / total AS support
FROM pairs WHERE item < partner AND 20 * baskets >= total
"""

ASSOCIATION_RULES = f"""
WITH {PAIRS_CTE}
SELECT item AS antecedent, partner AS consequent, item || ' -> ' || partner AS rule,
       {rounded("own / total", 3)} AS supp_antecedent,
       {rounded("other / total", 3)} AS supp_consequent,
       {rounded("baskets / total", 3)} AS supp_pair,
       {rounded("(baskets / total) / (own / total)", 3)} AS confidence,
       {rounded("(baskets / total) / ((own / total) * (other / total))", 3)} AS lift
FROM pairs WHERE 20 * baskets >= total
"""

TOP_RULES = f"""
SELECT row_number() OVER (ORDER BY lift DESC, confidence DESC, rule)::INT AS rank,
       * EXCLUDE (antecedent, consequent)
FROM ({ASSOCIATION_RULES}) WHERE lift > 1.05 QUALIFY rank <= 12
"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE {PAIRS_CTE},
frequent AS (SELECT * FROM members JOIN singles USING (item) WHERE 20 * baskets >= total),
subsets(txn_id, items, total) AS (
    SELECT txn_id, [item], total FROM frequent
    UNION ALL
    SELECT txn_id, list_append(items, item), subsets.total
    FROM subsets JOIN frequent USING (txn_id) WHERE item > items[-1]
    QUALIFY 20 * count(*) OVER (PARTITION BY items, item) >= subsets.total
)
SELECT items, len(items)::INT AS item_count, count(*) AS baskets, count(*) / total AS support
FROM subsets GROUP BY items, total
"""

COLOCATION_PARTNERS = f"""
WITH {PAIRS_CTE}
SELECT item,
       row_number()
           OVER (PARTITION BY item ORDER BY baskets / other DESC, baskets DESC, partner)::INT
           AS rank,
       partner, baskets, baskets / own AS confidence, baskets * total / (own * other) AS lift
FROM pairs WHERE {_AFFINITY_CONDITION} QUALIFY rank <= 3
"""

COLOCATION_GROUPS = f"""
WITH RECURSIVE {PAIRS_CTE},
links AS (
    SELECT item, partner FROM pairs WHERE {_AFFINITY_CONDITION} AND 10 * baskets >= greatest(own, other)
),
reach(item, origin) AS (
    SELECT item, item FROM links
    UNION
    SELECT partner, origin FROM reach JOIN links USING (item) WHERE origin < partner
)
SELECT item, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, degree AS links
FROM (SELECT item, min(origin) AS group_id FROM reach GROUP BY item)
JOIN (SELECT item, count(*) AS degree FROM links GROUP BY item) USING (item)
"""
