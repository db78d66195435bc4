"""Result tables: task-partitioned results, versioned tables and change logs."""
