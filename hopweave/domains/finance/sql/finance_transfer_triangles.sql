WITH transfers AS (
    SELECT src, dst FROM finance_edges WHERE label = 'AccountTransferAccount' AND src != dst
), pairs AS (
    SELECT least(src, dst) AS low, greatest(src, dst) AS high, count(*) AS transfers FROM transfers GROUP BY ALL
), cycles AS (
    SELECT x.src AS one, y.src AS two, z.src AS three, count(*) AS ways
    FROM transfers x JOIN transfers y ON y.src = x.dst JOIN transfers z ON z.src = y.dst AND z.dst = x.src
    GROUP BY ALL
)
SELECT ab.low AS account_a, ab.high AS account_b, bc.high AS account_c,
       ab.transfers + bc.transfers + ac.transfers AS transfers,
       coalesce(forth.ways, 0) AS forward_cycles, coalesce(back.ways, 0) AS backward_cycles
FROM pairs ab
JOIN pairs bc ON bc.low = ab.high
JOIN pairs ac ON ac.low = ab.low AND ac.high = bc.high
LEFT JOIN cycles forth ON forth.one = ab.low AND forth.two = ab.high AND forth.three = bc.high
LEFT JOIN cycles back ON back.one = ab.low AND back.two = bc.high AND back.three = ab.high
