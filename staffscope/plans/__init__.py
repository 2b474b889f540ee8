"""Jobs: one function per report, each taking a session and the folder of input tables."""
