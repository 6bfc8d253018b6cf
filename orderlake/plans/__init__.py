"""DataFrame programs: silver transforms, gold reports, audits and analyses."""
