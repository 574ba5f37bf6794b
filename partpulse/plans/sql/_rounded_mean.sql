-- An aggregate: the mean of clicks to four places, halves away from zero.
(sign(sum(clicks)) * ((abs(sum(clicks)) * 20000 + count(clicks)) // (2 * count(clicks))))::DECIMAL(28, 0) * 0.0001
