SELECT entity_id, ratio, ratio_2, ratio_z, ratio_2_z, ratio_z + ratio_2_z AS conflict_score FROM scaled WHERE ratio_z + ratio_2_z IS NOT NULL
