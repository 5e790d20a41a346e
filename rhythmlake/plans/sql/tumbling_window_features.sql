WITH /*include decoded_messages*/, /*include window_features_core size_s=30 slide_us=30000000 size_us=30000000 per_row=1*/
SELECT * FROM features
