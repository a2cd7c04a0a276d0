from profilemill.cli import main

main()
