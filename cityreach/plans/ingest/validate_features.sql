SELECT city_id, feature_id, copies, status FROM ${tagged_features}
