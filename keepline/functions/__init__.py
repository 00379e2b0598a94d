"""Column expressions shared by the operators. They only build query plans and never trigger a Spark job."""
