list_sort(coalesce(map_entries(input_props), []))
