SELECT DISTINCT * EXCLUDE (sampled_text) FROM {{groundwater_analyses}}
