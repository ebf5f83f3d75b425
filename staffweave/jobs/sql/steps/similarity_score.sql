-- An expression: the similarity of name_1 and name_2, by the textbook table of common subsequence lengths.
200.0::DOUBLE * list_reduce(
    [[0 FOR j IN range(length(name_2) + 1)]] || [[unicode(c)] FOR c IN regexp_extract_all(lower(name_1), '.')],
    lambda above, letter: list_reduce(
        [[j::INT] FOR j IN range(length(name_2) + 1)],
        lambda line, j: list_append(line, CASE
            WHEN unicode(substr(lower(name_2), j[1], 1)) = letter[1] THEN above[j[1]] + 1
            ELSE greatest(above[j[1] + 1], line[-1])
        END)
    )
)[-1] / (length(name_1) + length(name_2))
