SELECT *, resume_offset + 1 AS legacy_resume_offset FROM ({{resume_positions}})
