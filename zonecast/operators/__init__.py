"""DataFrame -> DataFrame operators of the demand-forecast flow."""
