-- An aggregate: the population deviation of clicks to four places, from an exact integer square root.
([
    [
        (root - (root * root > scaled)::INT + count(clicks)) // (2 * count(clicks))
        FOR root IN [(sqrt(scaled)::HUGEINT + scaled // greatest(sqrt(scaled)::HUGEINT, 1)) // 2]
    ][1]
    FOR scaled IN [400000000 * (count(clicks) * sum(clicks * clicks) - sum(clicks) * sum(clicks))]
][1])::DECIMAL(28, 0) * 0.0001
