SELECT part_number FROM frames UNION SELECT part_number FROM extra_exclusions
