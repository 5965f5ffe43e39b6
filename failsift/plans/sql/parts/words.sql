list_sort(list_distinct(list_filter(regexp_extract_all(signature, '[\p{L}\p{Nd}]+'),
                                    lambda word: NOT regexp_matches(word, '\p{Nd}'))))
