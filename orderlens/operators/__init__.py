"""Pure ``DataFrame -> DataFrame`` reports and audits over the extract tables."""
